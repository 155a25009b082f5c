"""plans of salesmart."""
