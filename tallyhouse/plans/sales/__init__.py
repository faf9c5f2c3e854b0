"""Reports on invoiced sales by month, item, invoice and salesperson."""
