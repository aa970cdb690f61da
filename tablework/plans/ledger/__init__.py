"""Expense ledger pipelines: request validation, change logs, users, statements and top categories."""
