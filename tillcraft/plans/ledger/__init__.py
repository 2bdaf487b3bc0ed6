"""The decision ledger: verdicts, the actions they trigger, and the obligations those actions create."""
