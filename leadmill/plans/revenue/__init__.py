"""Payment analytics: revenue by manager and period, and outstanding receivables."""
