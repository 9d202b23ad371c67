"""DataFrame-to-DataFrame operators of the inventory, reconciliation and reports."""
