"""The stages of the feature-table job, each a DataFrame -> DataFrame function."""
