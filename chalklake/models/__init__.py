"""Models trained on the Silver layer: school profiles, adjusted scores, forecasts and imputation."""
