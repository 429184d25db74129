"""End-to-end plans: the retrain and scoring jobs, and ready-made queries over a folder of tables."""
