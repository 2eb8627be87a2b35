"""Period-close reports: subtotals, ageing, backlog, input tax and audit checks."""
