SELECT unnest(['Auto', 'Homeowners', 'Commercial Property', 'General Liability'])
