"""Models trained on the competition catalogue and the ranking history."""
