"""Feed jobs composed from the operators: cleaning, validation, star loads,
arrival routing and the reports built on them."""
