"""Entity resolution for properties, offices and agents."""
