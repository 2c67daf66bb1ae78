"""Rating curves, which convert a stage to a flow."""
