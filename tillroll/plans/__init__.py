"""Batch jobs that build receipts, apply print results and maintain the stored shop state."""
