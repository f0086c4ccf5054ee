"""Relational database support for the weather tables: delivery, the hourly job and history archiving."""
