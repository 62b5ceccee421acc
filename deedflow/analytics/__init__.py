"""Analytics reports on house ownership and prices."""
