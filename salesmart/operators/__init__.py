"""operators of salesmart."""
