"""Training, validation, persistence and scoring of fraud models."""
