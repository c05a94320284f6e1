"""DataFrame -> DataFrame operators of the holdout workflow."""
