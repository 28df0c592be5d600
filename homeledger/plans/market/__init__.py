"""Market metrics computed from home sales and listings."""
