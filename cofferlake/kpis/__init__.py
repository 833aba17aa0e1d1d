"""The twelve banking KPIs, as long-format tables of code, grain and value."""
