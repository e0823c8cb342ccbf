"""Reports and pipelines built from the operators, with checking SQL beside them."""
