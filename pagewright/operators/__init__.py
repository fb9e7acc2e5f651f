"""DataFrame-to-DataFrame operators: page extraction, quote rows, trailing
means, offer records, pagination chains and the offer history merge."""
