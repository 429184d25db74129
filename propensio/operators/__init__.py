"""DataFrame-to-DataFrame operators: preparation, audience joins, sampling, ranking, evaluation, model."""
