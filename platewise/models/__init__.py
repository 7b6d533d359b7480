"""Machine learning jobs on menus and reviews: scores, predictions, recommendations and clusters."""
