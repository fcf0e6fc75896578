"""Writers: atomic table publishing and report files."""
