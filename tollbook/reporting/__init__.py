"""Usage and revenue reports, and the views that publish them."""
