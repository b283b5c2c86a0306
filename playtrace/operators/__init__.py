"""The models and reports, each a pure DataFrame -> DataFrame transformation."""
