"""Access control: row-level security, column masking and group membership."""
