"""Writers: versioned table publishing, catalog registration and file exports."""
