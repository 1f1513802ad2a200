"""Entity resolution and missing-value imputation for brewery listings."""
