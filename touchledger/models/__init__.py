"""The core models: three staging views, the journey table and the two marts."""
