"""Build, merge, publish and export the staging model and the rate fact table."""
