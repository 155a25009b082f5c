"""functions of salesmart."""
