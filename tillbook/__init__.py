"""Tillbook loads a restaurant chain's emailed sales and payment documents into typed Spark tables."""
