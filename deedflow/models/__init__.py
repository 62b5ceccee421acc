"""Models trained on loaded houses to validate pending houses and impute their missing values."""
