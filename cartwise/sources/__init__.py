"""Reading raw tables, uploaded CSV text and stored marts."""
