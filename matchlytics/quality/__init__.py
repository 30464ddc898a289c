"""Data quality audits of rows dropped or distorted by loading, cleaning and match reconstruction."""
