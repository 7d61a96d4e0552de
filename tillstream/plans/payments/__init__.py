"""Order-payment matching: paid orders, unpaid orders and payment issues."""
