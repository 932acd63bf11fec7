"""Models trained on the loaded data for record matching, validation and imputation."""
