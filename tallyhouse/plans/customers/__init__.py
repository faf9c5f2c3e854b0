"""Customer account jobs: purchases, billing and table maintenance."""
