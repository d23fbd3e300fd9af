"""Models trained on the reviews or supplied by the user."""
