"""sources of salesmart."""
