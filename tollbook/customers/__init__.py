"""Customer behaviour analytics and account relationships."""
