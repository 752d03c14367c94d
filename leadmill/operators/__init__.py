"""CRM-agnostic DataFrame operators that avoid concentrating hot keys in a single task."""
