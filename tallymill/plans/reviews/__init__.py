"""App-store reviews: from a raw CSV export to a document collection and reports."""
