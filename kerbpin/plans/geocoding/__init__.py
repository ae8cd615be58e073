"""Jobs that geocode tickets, maintain the geocode cache and publish the results."""
