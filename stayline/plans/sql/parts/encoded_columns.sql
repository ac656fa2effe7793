gender, multiple_lines, internet_service, contract, payment_method, online_security, online_backup,
device_protection, tech_support, streaming_tv, streaming_movies
