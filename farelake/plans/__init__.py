"""Models, analytics and pipelines built from the operators."""
