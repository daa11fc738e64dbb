"""DataFrame-to-DataFrame building blocks: outcome and year filters, the order
total and report projection, joins on the order id, global sorts and previews,
deduplication, numbering within groups that tolerates one huge group, and
column profiles."""
