"""History and analyses of observed coverage."""
