"""DataFrame-to-DataFrame operators over change frames, message frames and logs."""
