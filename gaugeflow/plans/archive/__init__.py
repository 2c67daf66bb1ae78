"""Long-term archive maintenance and CSV import and export."""
