"""Machine learning jobs: ratings, archetypes, placement effects, predictions and recommendations."""
