"""The fleet, retail, quality, experiment, model and forecast jobs, composed from operators."""
