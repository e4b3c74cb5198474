"""Daily metric arrays, the monthly reduced fact table and related reports for web hosts."""
