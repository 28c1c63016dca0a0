"""Data quality audits for records that cleaning silently drops and suspect records it retains."""
