"""streaming of salesmart."""
