"""Search-to-booking conversion reports."""
