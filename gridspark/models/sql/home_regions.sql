SELECT unnest(['NSW1', 'VIC1', 'QLD1', 'SA1', 'TAS1']) AS region_id,
       unnest(['New South Wales', 'Victoria', 'Queensland', 'South Australia', 'Tasmania'])
           AS region_name
