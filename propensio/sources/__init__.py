"""Reading tables and files, writing partitioned outputs, and keeping versioned models."""
