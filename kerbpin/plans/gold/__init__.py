"""Jobs that match tickets to address points and evaluate match quality."""
