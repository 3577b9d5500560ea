"""Processing of the entity tables (customers, users, subscriptions, invoices) before conversion to events."""
