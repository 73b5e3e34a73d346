"""Connected components, as the core library finds them."""

from cardwatch.operators.components import components

__all__ = ["components"]
