"""Transform raw CRM documents into flattened leads and CSV exports."""
