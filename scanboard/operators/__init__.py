"""DataFrame-to-DataFrame jobs over the card service's tables."""
