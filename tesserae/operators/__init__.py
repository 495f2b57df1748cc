"""Reusable DataFrame operators: relational building blocks and skew-safe ordered scans."""
