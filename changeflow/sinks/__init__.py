"""Writers: tables, text files and topics (message frames landed as files)."""
