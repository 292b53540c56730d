"""Preparation of training text: one module per operator, thin jobs in ``jobs``."""
